"""Shared CTEs for the DuckDB reference queries over message logs.

These are independent of the Spark implementation and use a different approach: every message is parsed,
and values are unnested into one row each and joined to their field metadata.
"""

FEED_SETTINGS = """
    SELECT *, string_split(coalesce(alpha_conversion_fields, ''), ',') AS listed, true AS cleanse FROM feed_settings"""
DEFAULT_SETTINGS = """
    SELECT DISTINCT feed_id, '' AS optimize_mode, false AS alpha_conversion, [''] AS listed, false AS cleanse
    FROM delivered"""

_CSV_VALUE_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*)?'
RECORDS_EXPR = f"[r for r in regexp_extract_all(coalesce(body, ''), '{_CSV_VALUE_PATTERN}(?:,{_CSV_VALUE_PATTERN})*') if r != '']"

_ATTRIBUTES_SCHEMA = """{
    "message.batchIndex": "BIGINT",
    "ABAP": {"Kind": "VARCHAR", "Fields": [
        {"Name": "VARCHAR", "Type": "VARCHAR", "Kind": "VARCHAR", "Length": "INTEGER", "Decimals": "INTEGER"}]},
    "metadata": [{"Field": {"COLUMNNAME": "VARCHAR", "KEY": "VARCHAR", "ABAPTYPE": "VARCHAR",
        "ABAPLEN": "VARCHAR", "OUTPUTLEN": "VARCHAR", "MD_DOMNAME": "VARCHAR"}}]}"""
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

# String tokens that represent a missing value.
_NULL_TOKENS = """('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')"""


def to_utc(timestamp: str) -> str:
    """Build an expression that converts to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def steps(message_log: str = "feed_messages", settings: str = FEED_SETTINGS) -> str:
    """Build a `WITH` clause that parses a log into CTEs: `delivered`, `messages`, `fields`, `cells`, `sound`, etc."""
    return rf"""
WITH RECURSIVE parsed AS (
    SELECT * REPLACE ({to_utc("received_at")} AS received_at),
        from_json(CASE WHEN json_valid(attributes) THEN attributes END, '{_ATTRIBUTES_SCHEMA}') AS j
    FROM {message_log}
), classified AS (
    SELECT *, CASE WHEN j.ABAP.Kind = 'Element' THEN 'marker' WHEN len(j.ABAP.Fields) > 0 THEN 'data' ELSE 'broken' END
        AS message_class
    FROM parsed
), delivered AS (
    SELECT * EXCLUDE (j), CASE WHEN message_class != 'broken' THEN j['message.batchIndex'] END AS batch_index,
        j.ABAP.Fields AS field_list, coalesce([e.Field for e in j.metadata], []) AS dictionary
    FROM classified
), settings AS ({settings}
), messages AS (
    SELECT *, {RECORDS_EXPR} AS record_list,
        CASE WHEN message_class = 'data'
            THEN min(msg_seq) OVER (PARTITION BY feed_id, message_class, field_list, dictionary) END AS first_seq
    FROM (SELECT DISTINCT ON (msg_seq) * FROM delivered)
), seen_layouts AS (
    SELECT feed_id, first_seq, any_value(field_list) AS field_list, any_value(dictionary) AS dictionary,
        max(msg_seq) AS last_seq, count(*) AS messages,
        row_number() OVER (PARTITION BY feed_id ORDER BY first_seq)::INT AS layout_no
    FROM messages WHERE message_class = 'data' GROUP BY feed_id, first_seq
), listed_fields AS (
    SELECT *, f.Name IN ('TABLE_NAME', 'IUUC_OPERATION') AS technical,
        CASE WHEN NOT technical THEN [e for e in dictionary if e.COLUMNNAME = f.Name][1] END AS entry
    FROM (SELECT feed_id, first_seq, dictionary, unnest(field_list) AS f,
        generate_subscripts(field_list, 1)::INT AS column_no FROM seen_layouts)
), fields AS (
    SELECT feed_id, first_seq, column_no, f, entry, technical, f.Name AS field_name, f.Kind AS kind,
        f.Decimals AS decimals, replace(f.Name, '/', '_') AS target_column, coalesce(entry.KEY = 'X', false) AS is_key,
        if(technical, 'CHAR', entry.ABAPTYPE) AS abap_type, if(technical, f.Length, entry.ABAPLEN::INT) AS abap_len,
        if(technical, 0, entry.OUTPUTLEN::INT) AS output_len, if(technical, 'SAP_DI', entry.MD_DOMNAME) AS domain_name,
        domain_name IN ('/SCWM/DO_TIMESTAMP_WH', '/SCMB/TMDL_TZNTSTMPS') AS packed,
        NOT technical AND entry IS NULL AS unmatched,
        count(*) OVER (PARTITION BY feed_id, first_seq, replace(f.Name, '/', '_')) > 1 AS collides
    FROM listed_fields
), layouts AS (
    SELECT feed_id, first_seq, last_seq, layout_no, messages, count(*)::INT AS field_count,
        NOT bool_or(unmatched OR collides) AS usable,
        bool_or(is_key) AND bool_or(field_name = 'IUUC_OPERATION') AS merges,
        coalesce(list(target_column ORDER BY column_no) FILTER (is_key), []) AS primary_key,
        coalesce(list(field_name ORDER BY column_no) FILTER (is_key), []) AS key_names,
        coalesce(list(field_name) FILTER (technical), []) AS technical_names
    FROM seen_layouts JOIN fields USING (feed_id, first_seq) GROUP BY ALL
), base_fields AS (
    SELECT fields.* FROM fields JOIN layouts USING (feed_id, first_seq) WHERE layout_no = 1 AND usable
), records AS (
    SELECT *, [if(starts_with(v, '"'), replace(v[2:-2], '""', '"'), v)
        for v in regexp_extract_all(',' || record, ',({_CSV_VALUE_PATTERN})', 1)] AS value_list
    FROM (SELECT feed_id, first_seq, msg_seq, unnest(record_list) AS record,
        (generate_subscripts(record_list, 1) - 1)::INT AS row_pos FROM messages WHERE message_class = 'data')
), raw_cells AS (
    SELECT feed_id, first_seq, layout_no, msg_seq, row_pos, unnest(value_list) AS raw,
        generate_subscripts(value_list, 1) AS column_no
    FROM records JOIN layouts USING (feed_id, first_seq) WHERE usable AND len(value_list) = field_count
), read_cells AS (
    SELECT * EXCLUDE (f, entry), raw IN {_NULL_TOKENS} AS null_token,
        if(optimize_mode = 'Optimize with NULLS' AND null_token, '', raw) AS v
    FROM raw_cells JOIN fields USING (feed_id, first_seq, column_no) JOIN settings USING (feed_id)
), cells AS (
    SELECT feed_id, first_seq, layout_no, msg_seq, row_pos, column_no, field_name, is_key, raw, null_token,
        CASE WHEN domain_name = 'TZNTSTMPS' THEN contains(v, '9999-99-99T')
            WHEN packed THEN v = '0'
            WHEN kind = 'D' THEN v = '9999-99-99'
            ELSE kind IN ('C', 'X', 'N') AND domain_name = 'MEINS' AND v = 'undefined' END AS placeholder,
        v = '' OR placeholder OR coalesce(CASE
            WHEN domain_name = 'TZNTSTMPS'
                THEN regexp_full_match(v, '\d{{4}}-\d\d-\d\d[T ]{_TIME_PATTERN}') AND year(try_cast(v[:10] AS DATE)) > 0
            WHEN packed THEN regexp_full_match(v, '\d{{14}}') AND year(try_strptime(v, '%Y%m%d%H%M%S')) > 0
            WHEN kind = 'D' THEN regexp_full_match(v, '\d{{4}}-\d\d-\d\d') AND year(try_cast(v AS DATE)) > 0
            WHEN kind = 'T' THEN regexp_full_match(v, '{_TIME_PATTERN}')
            WHEN kind IN ('I', 's') THEN regexp_full_match(v, '-?\d{{1,18}}')
            WHEN kind = 'P' THEN regexp_full_match(v, '-?\d+(\.\d+)?')
                AND len(regexp_extract(v, '^-?0*(\d*)', 1)) <= abap_len - decimals
                AND len(split_part(v, '.', 2)) <= decimals
            WHEN kind = 'F'
                THEN regexp_full_match(v, '-?\d+(\.\d+)?([Ee][+-]?\d+)?') AND isfinite(try_cast(v AS DOUBLE))
            WHEN kind IN ('C', 'X', 'N') THEN (kind != 'N' OR regexp_full_match(v, '\d+'))
                AND (output_len = 0 OR len(if(domain_name = 'MEINS', replace(v, 'undefined', ''), v)) <= output_len)
            ELSE true END, false) AS fits,
        nullif(CASE
            WHEN NOT cleanse THEN v
            WHEN domain_name = 'TZNTSTMPS' THEN epoch_us(try_cast(if(placeholder, '', v[:19]) AS TIMESTAMP))::VARCHAR
            WHEN domain_name = 'MEINS' THEN replace(v, 'undefined', '')
            WHEN packed AND optimize_mode IN ('Optimize', 'Optimize with NULLS')
                THEN epoch_us(try_strptime(v, '%Y%m%d%H%M%S'))::VARCHAR
            WHEN packed THEN nullif(v, '0')
            WHEN domain_name = 'DATUM' THEN replace(v, '9999-99-99', '')
            WHEN abap_type = 'TIMS' THEN v[:8]
            WHEN kind = 'N' AND optimize_mode = 'Optimize with NULLS' THEN regexp_replace(v, '^0+(\d)', '\1')
            WHEN alpha_conversion AND (domain_name = '/SCWM/DO_TU_NUM' OR list_contains(listed, field_name))
                THEN ltrim(v, '0')
            ELSE v END, '') AS cleansed,
        if(kind = 'D', nullif(cleansed, '9999-99-99'), cleansed) AS written
    FROM read_cells
), judged AS (
    SELECT feed_id, first_seq, layout_no, msg_seq, row_pos,
        coalesce(list(field_name ORDER BY column_no) FILTER (NOT fits), []) AS bad_fields,
        list(raw ORDER BY column_no) AS raw, list(cleansed ORDER BY column_no) AS cleansed,
        list(written ORDER BY column_no) AS t,
        coalesce(list(written ORDER BY column_no) FILTER (is_key), []) AS key_values,
        count(*) FILTER (field_name = 'IUUC_OPERATION' AND written = 'D') > 0 AS deleted
    FROM cells GROUP BY ALL
), sound AS (
    SELECT * FROM judged WHERE layout_no = 1 AND bad_fields = []
)"""


def build_feed_ctes(
    table: str, mode: str = "Optimize", listed: str = "", cleanse: bool = True
) -> str:
    """Build the `steps` CTEs for a table that contains a single feed."""
    settings = f"""SELECT 0 AS feed_id, '{mode}' AS optimize_mode, true AS alpha_conversion,
        string_split('{listed}', ',') AS listed, {cleanse} AS cleanse"""
    return steps(f"(SELECT 0 AS feed_id, * FROM {table})", settings)


def latest_changes_query(
    changes_query: str, key_cols: str, order_prefix: str = ""
) -> str:
    """Build a query for the latest change per key."""
    order_by = f"{order_prefix} msg_seq DESC, row_pos DESC"
    return f"SELECT * FROM ({changes_query}) QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by}) = 1"


def replica_query(changes_query: str, key_cols: str, order_prefix: str = "") -> str:
    """Build a query for the latest change per key, excluding keys whose latest change is a delete."""
    return f"SELECT * FROM ({latest_changes_query(changes_query, key_cols, order_prefix)}) WHERE iuuc_operation IS DISTINCT FROM 'D'"


def packed(row_sizes_query: str) -> str:
    """Build a query that assigns a `batch_no` to each row of `max_bytes`, `msg_seq`, `row_pos` and `bytes`."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY max_bytes, msg_seq ORDER BY row_pos) AS place FROM ({row_sizes_query})
), placed AS (
    SELECT *, 0 AS batch_no, bytes AS filled FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, batch_no + (filled + n.bytes > n.max_bytes)::INT,
        n.bytes + if(filled + n.bytes > n.max_bytes, 0, filled)
    FROM placed p JOIN numbered n ON n.max_bytes = p.max_bytes AND n.msg_seq = p.msg_seq AND n.place = p.place + 1
)
SELECT * FROM placed"""
