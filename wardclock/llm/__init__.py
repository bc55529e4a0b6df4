"""Text corpus preprocessing for language-model training: filtering, deduplication, scanning and tokenization.

Unless documented otherwise, an operator takes a DataFrame with a `text` column and returns the same rows
with columns added. Other columns pass through unchanged regardless of name, except that an added column
replaces one of the same name. Null text is treated as empty, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
