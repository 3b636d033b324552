"""DuckDB reference queries for the discovery jobs, using brute-force matching of files to folders."""

_REQUEST_CTES = r"""
WITH requests AS (
    SELECT *, rtrim(source_path, '/') AS folder, coalesce(discovery_engine, 'auto_loader') = 'auto_loader' AS streaming
    FROM run_requests
), folders AS (
    SELECT DISTINCT folder FROM requests WHERE folder != ''
), contents AS (
    SELECT folder, substr(file_url, length(folder) + 2) AS relative_path, size_bytes, modified_at,
           regexp_matches('/' || relative_path, '/[_.]') AS is_hidden,
           nullif(lower(regexp_extract(relative_path, '\.([^./]*)$', 1)), '') AS ext
    FROM folders JOIN lake_files ON starts_with(file_url, folder || '/')
)
"""

REQUESTED_FILES = _REQUEST_CTES + "SELECT * EXCLUDE (ext) FROM contents"

DISCOVERY_RECORDS = rf"""{_REQUEST_CTES}
SELECT folder || '/' AS abfss_path,
       split_part(split_part(folder, '@', 2), '.', 1) AS storage_account,
       substr(split_part(folder, '@', 1), 9) AS container,
       regexp_replace(folder || '/', '^abfss://[^/]*/', '') AS prefix,
       count(relative_path) AS files_found,
       coalesce(list_sort(list(DISTINCT ext) FILTER (ext IS NOT NULL)), []) AS detected_formats
FROM folders LEFT JOIN contents USING (folder)
WHERE regexp_matches(folder, '^abfss://[^/@.]+@[^/@.]+\.') GROUP BY folder
"""

REQUEST_LAUNCH_CHECKS = f"""{_REQUEST_CTES}
SELECT request_id,
       coalesce(source_path != '', false) AS has_path,
       coalesce(starts_with(source_path, 'abfss://'), false) AS is_abfss,
       coalesce(files, 0) AS files_found,
       coalesce(discovery_engine IN ('auto_loader', 'plain_read'), true)
           AND coalesce(write_mode IN ('incremental', 'full_refresh'), true) AS options_valid,
       has_path AND is_abfss AND options_valid AND files_found > 0 AS may_launch
FROM requests LEFT JOIN (SELECT folder, count(*) AS files FROM contents GROUP BY 1) USING (folder)
"""

REQUEST_FORMATS = f"""{_REQUEST_CTES}, entries AS (
    SELECT folder, list(CASE WHEN starts_with(relative_path, '_delta_log/') THEN 'delta'
                             WHEN NOT contains(relative_path, '/') THEN ext END) AS kinds
    FROM contents GROUP BY 1
), looked AS (
    SELECT *, CASE WHEN list_contains(kinds, 'delta') THEN 'delta' WHEN list_contains(kinds, 'parquet') THEN 'parquet'
                   WHEN list_contains(kinds, 'json') THEN 'json'
                   WHEN list_contains(kinds, 'csv') THEN 'csv' END AS seen,
           CASE WHEN source_format NOT IN ('', 'auto') THEN 'declared' WHEN kinds IS NULL THEN 'unlistable'
                WHEN seen IS NOT NULL THEN 'detected' ELSE 'default' END AS basis
    FROM requests LEFT JOIN entries USING (folder)
)
SELECT request_id,
       CASE basis WHEN 'declared' THEN source_format WHEN 'default' THEN 'csv' ELSE seen END AS resolved_format, basis
FROM looked
"""

REQUESTED_FOLDER_FORMATS = rf"""{_REQUEST_CTES}, kinds AS (
    SELECT *,
           regexp_extract(regexp_replace(lower(relative_path), '\.(gz|bz2|zst)$', ''), '\.([^./]*)$', 1) AS inner_ext,
           CASE WHEN is_hidden THEN NULL WHEN inner_ext IN ('jsonl', 'ndjson') THEN 'json' ELSE inner_ext END AS kind
    FROM contents
), resolved AS (
    SELECT folder, CASE WHEN bool_or(starts_with(relative_path, '_delta_log/')) OR bool_or(kind = 'delta') THEN 'delta'
                        WHEN bool_or(kind = 'parquet') THEN 'parquet'
                        WHEN bool_or(kind = 'json') THEN 'json' ELSE 'csv' END AS resolved_format
    FROM kinds GROUP BY 1
)
SELECT folder, resolved_format,
       count(*) FILTER (kind = replace(resolved_format, 'delta', 'parquet')) AS matching_files,
       count(kind) - matching_files AS foreign_files
FROM kinds JOIN resolved USING (folder) GROUP BY 1, 2
"""

FOLDER_TREE = """
WITH levels AS (
    SELECT *, string_split(file_url, '/') AS parts, unnest(range(3, len(parts))) AS taken FROM lake_files
)
SELECT array_to_string(parts[:taken], '/') AS folder, (taken - 3)::INTEGER AS depth,
       count(*) FILTER (taken + 1 = len(parts)) AS direct_files, count(*) AS files_found,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at,
       bool_or(parts[taken + 1] = '_delta_log' AND taken + 1 < len(parts)) AS is_delta
FROM levels GROUP BY 1, 2
"""

REQUEST_PARAMETERS = r"""
WITH given AS (
    SELECT *, coalesce(catalog_name, 'main') || '.' || coalesce(schema_prefix, 'medallion') AS stem,
           coalesce(table_name, 'dataset') AS dataset,
           coalesce(nullif(checkpoint_root, ''), rtrim(source_path, '/') || '/_checkpoints') AS root,
           [regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               FOR piece IN string_split(coalesce(primary_keys, ''), ',')] AS pieces
    FROM run_requests WHERE source_path != ''
)
SELECT request_id,
       stem || '_bronze.' || dataset AS bronze_table,
       stem || '_silver.' || dataset AS silver_table,
       stem || '_gold.' || dataset || '_summary' AS gold_table,
       coalesce(discovery_engine, 'auto_loader') AS discovery_engine,
       coalesce(write_mode, 'incremental') AS write_mode,
       root || '/bronze_schema' AS schema_location,
       root || '/bronze_write' AS write_checkpoint,
       [piece FOR piece IN pieces IF piece != ''] AS key_columns
FROM given
"""

SHARED_CHECKPOINTS = f"""{_REQUEST_CTES}, users AS (
    SELECT coalesce(rtrim(nullif(checkpoint_root, ''), '/'), folder || '/_checkpoints') AS checkpoint_path,
           count(*) AS asked, min(requested_at) AS since
    FROM requests WHERE streaming AND source_path != ''
    GROUP BY 1, folder, coalesce(catalog_name, 'main'), coalesce(schema_prefix, 'medallion'),
             coalesce(table_name, 'dataset')
)
SELECT checkpoint_path, count(*) AS datasets, sum(asked)::BIGINT AS requests, list_sort(list(since))[2] AS shared_since
FROM users GROUP BY 1 HAVING count(*) > 1
"""

REQUEST_WORKLOADS = f"""{_REQUEST_CTES}, spans AS (
    SELECT request_id, folder, requested_at,
           CASE WHEN streaming THEN lag(requested_at) OVER (
               PARTITION BY streaming, folder, coalesce(checkpoint_root, '') ORDER BY requested_at, request_id
           ) END AS read_until
    FROM requests
)
SELECT request_id, count(size_bytes) AS files_to_read, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_to_read
FROM spans LEFT JOIN contents ON spans.folder = contents.folder AND NOT is_hidden AND modified_at <= requested_at
    AND (read_until IS NULL OR modified_at > read_until)
GROUP BY 1
"""
