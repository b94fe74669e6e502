"""Reference SQL (DuckDB dialect) for the word count over ``documents``."""

WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '\s+')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""
