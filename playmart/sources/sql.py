"""DuckDB reference queries that define the expected output of the source jobs for a dataset."""

from playmart.sql import json_object_or_null, null_if_blank

SOURCE_FILE_INVENTORY = """
SELECT path, regexp_replace(path, '/?[^/]*$', '') AS folder, sum(strlen(line) + 1)::BIGINT AS size_bytes
FROM log_lines WHERE starts_with(path, 'log') GROUP BY path"""


def _json_text_at(path: str) -> str:
    return null_if_blank(f"json_extract_string(document, '{path}')")


JSON_PATHS_EXTRACT = f"""
SELECT path, line_no,
    {_json_text_at("$.userId")} AS user_text,
    {_json_text_at("$.page")} AS page,
    {_json_text_at("$.client.app.version")} AS app_version,
    {_json_text_at('$.client."net type"')} AS net_type,
    {_json_text_at("$.client.screen[0]")} AS screen_width,
    {_json_text_at("$.client.screen[1]")} AS screen_height
FROM (SELECT *, {json_object_or_null("line")} AS document FROM log_lines) WHERE document IS NOT NULL"""
