"""``DataFrame`` transformations for cleaning, features, reports and metrics.

Throughout this package, *payments* are deduplicated rows with no NaN or infinite values, such as the output of
``cleaning.deduplicate_payments`` or the feature table.
"""
