"""Profiling jobs over the credit tables of a folder: shapes, missing values,
categories and numeric distributions. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import numeric_columns, string_columns
from creditlens.operators import categories, distribution, profile
from creditlens.operators.links import link_report
from creditlens.sources.tables import MONTHLY_TABLES, read_table, read_tables

EXCLUDED = ("SK_ID_CURR", "TARGET")
# Relative rank error of the approximate quartiles.
APPROX_RANK_ERROR = 0.001


def _application(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application")


def _numeric(app: DataFrame) -> list[str]:
    return numeric_columns(app, EXCLUDED)


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of each credit table, with its position and kind."""
    return profile.column_kinds(spark, read_tables(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each credit table."""
    return profile.table_shape(read_tables(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each credit table, worst first."""
    return profile.missing_report(read_tables(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit table: columns, and columns with a missing value."""
    return profile.missing_summary(read_tables(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank of every value of every string column of the application table."""
    return categories.value_counts(_application(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values a chart of each application string column shows by name."""
    return categories.top_categories(_application(spark, data_dir))


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of each category of every text column of the application table."""
    return categories.outcome_rates(_application(spark, data_dir), "TARGET")


def history_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the loan histories whose client or loan is unknown, or belongs to another client.

    The client features leave such rows out or count them for the wrong client.
    """
    tables = read_tables(spark, data_dir)
    monthly = {name: tables[name] for name in MONTHLY_TABLES}
    clients = link_report(tables["application"], {"bureau": tables["bureau"], "previous_application": tables["previous_application"], **monthly}, "SK_ID_CURR")
    loans = link_report(tables["previous_application"], monthly, "SK_ID_PREV", owner="SK_ID_CURR")
    return clients.union(loans).union(link_report(tables["bureau"], {"bureau_balance": tables["bureau_balance"]}, "SK_ID_BUREAU"))


def lump_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application rows with rare string values rewritten to 'other'."""
    app = _application(spark, data_dir)
    return categories.lump_rare_categories(app).select("SK_ID_CURR", *string_columns(app))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of frequent categories (rare ones as 'other') of each application string column."""
    return categories.category_distribution(_application(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of each numeric application column."""
    app = _application(spark, data_dir)
    return distribution.histogram(app, _numeric(app))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of each numeric application column."""
    app = _application(spark, data_dir)
    return distribution.box_stats(app, _numeric(app))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application values beyond the box-plot whiskers of their column."""
    app = _application(spark, data_dir)
    return distribution.box_outliers(app, _numeric(app))


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate box statistics of every numeric column of the instalment table."""
    ins = read_table(spark, data_dir, "installments_payments")
    cols = numeric_columns(ins, ("SK_ID_CURR", "SK_ID_PREV"))
    return distribution.box_stats(ins, cols, accuracy=int(round(1 / APPROX_RANK_ERROR)))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of each numeric application column per class."""
    app = _application(spark, data_dir)
    return distribution.class_histogram(app, _numeric(app))


def class_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric application column per class."""
    app = _application(spark, data_dir)
    return distribution.class_kde(app, _numeric(app))


def class_kde_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities per class from values pre-binned into 1,024 bins."""
    app = _application(spark, data_dir)
    return distribution.class_kde_binned(app, _numeric(app))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of each numeric application column per class and overall."""
    app = _application(spark, data_dir)
    return distribution.class_box_stats(app, _numeric(app))


FIGURE_SCHEMA = "figure string, column_name string, target int, point int, x double, y double, label string"


def _figure(df: DataFrame, figure: str, target, point, x, y, label) -> DataFrame:
    return df.select(
        F.lit(figure).alias("figure"),
        F.col("column_name"),
        (target if target is not None else F.lit(None)).cast("int").alias("target"),
        point.cast("int").alias("point"),
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
        label.cast("string").alias("label"),
    )


def _box_figure(stats: DataFrame, target) -> DataFrame:
    items = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    pairs = F.array(*[F.struct(F.lit(i).alias("label"), F.col(c).cast("double").alias("x"), F.lit(k).alias("k"))
                      for k, (i, c) in enumerate(zip(items, items))])
    long = stats.select("column_name", (target if target is not None else F.lit(None)).alias("target"), F.explode(pairs).alias("p"))
    return _figure(long, "box", F.col("target"), F.col("p.k"), F.col("p.x"), F.lit(None), F.col("p.label"))


def numeric_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind the histogram and box plot of every numeric application column.

    One long table: figure 'histogram' rows are bins (x = lower edge, y = count,
    label = upper edge), figure 'box' rows are the box statistics by name.
    """
    app = _application(spark, data_dir)
    cols = _numeric(app)
    hist = distribution.histogram(app, cols)
    hist_fig = _figure(hist, "histogram", None, F.col("bin"), F.col("lower"), F.col("count"), F.col("upper"))
    box_fig = _box_figure(distribution.box_stats(app, cols), None)
    return hist_fig.unionByName(box_fig)


def target_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind the per-class density, kernel curve and box plots of numeric application columns.

    Figures: 'density' (class histogram, x = lower edge, y = density),
    'kde' (x = grid point, y = density) and 'box' (per class and, with
    target NULL, for both classes).
    """
    app = _application(spark, data_dir)
    cols = _numeric(app)
    dens = distribution.class_histogram(app, cols)
    dens_fig = _figure(dens, "density", F.col("target"), F.col("bin"), F.col("lower"), F.col("density"), F.col("upper"))
    kde = distribution.class_kde(app, cols)
    kde_fig = _figure(kde, "kde", F.col("target"), F.col("point"), F.col("x"), F.col("density"), F.lit(None))
    box = distribution.class_box_stats(app, cols)
    box_fig = _box_figure(box, F.col("target"))
    return dens_fig.unionByName(kde_fig).unionByName(box_fig)
