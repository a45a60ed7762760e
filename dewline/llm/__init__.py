"""Text corpus preparation for language model training: filtering, deduplication and mixing.

All operators follow the same conventions. They process full texts and return the input rows and
columns with result columns appended. A result column overwrites an input column of the same name;
no other names are reserved. IDs are integers. Empty input gives empty output with the same columns.
"""
