"""Preparation of text and vector corpora for language-model training.

Near-duplicate and repeated-text removal, language identification, filters for
URLs, secrets and personal data, main-text extraction, benchmark
decontamination and sequence packing. Nothing else in the package imports this
subpackage.
"""
