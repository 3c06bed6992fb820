"""Text corpus preprocessing for language model training.

Nothing else in waferline depends on this package. It requires PySpark, xxhash and tokenizers.
"""
