"""DuckDB SQL for :mod:`ordercast.queries.files`. Covers only the landing step, as SQL cannot parse the files."""

LANDED_FILES = """
SELECT file_name, file_id, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       count(*) OVER (PARTITION BY file_name) - 1 AS n_skipped
FROM po_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, file_id) = 1
"""
