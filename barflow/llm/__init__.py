"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, every row gets its own result even if its ID is null or duplicated, and
empty input gives empty output. Other columns pass through, unless overwritten by an output column of the same name.
"""
