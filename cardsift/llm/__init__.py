"""Text and embedding preprocessing for language-model training. Nothing else in the library depends on this package.

Row-level operators add columns to their input and handle edge cases consistently: null text is treated as empty,
long texts are never truncated, duplicate rows get identical values, and an empty input produces an empty result.
Other columns pass through unchanged, including nulls, unless an added column with the same name overwrites them.
See each operator's docstring for additional edge cases.
"""
