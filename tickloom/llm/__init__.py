"""Text preprocessing for language model training: cleaning, labelling, deduplication, mixing and tokenization.

Each operator takes a DataFrame and its input column names, and returns the DataFrame with result columns added. Result
columns overwrite existing columns of the same name, and all others pass through unchanged. Text is never truncated,
null text is treated as an empty string, and an empty DataFrame produces an empty result.
"""
