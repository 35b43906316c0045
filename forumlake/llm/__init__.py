"""Prepare text for training language models: filter, deduplicate, sanitise, mix and tokenize it.

The operators take a DataFrame of documents with a string `text` and, where documented, an integer
`doc_id`. Unless its docstring says otherwise, an operator returns every input row once, with its
output columns added. An input column with the same name as an output column is overwritten. All
other columns pass through unchanged, regardless of name or type. Texts are always read in full.
"""
