"""Reference implementations of queries in plain DuckDB SQL, where possible. Tests compare the results."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), seen AS (
    SELECT page, source, host_pages, line, sum(length(line)) AS chars
    FROM (SELECT page, source, host_pages, unnest([trim(line, E' \t\f\r' || chr(11)) FOR line IN lines]) AS line
          FROM pages)
    WHERE line <> '' GROUP BY page, source, host_pages, line
), counted AS (
    SELECT *, count(*) OVER same >= 3 AND count(*) OVER same / host_pages > 0.0005 AS is_frequent,
           count(*) OVER same / host_pages > 0.05 AS in_template
    FROM seen WINDOW same AS (PARTITION BY source, line)
), judged AS (
    SELECT *, sum(CASE WHEN NOT is_frequent THEN chars WHEN in_template THEN 0 ELSE -chars END)
              OVER (PARTITION BY page) > 0 AS is_original
    FROM counted
), boilerplate AS (
    SELECT source, list(line) AS frequent
    FROM (SELECT source, line FROM judged WHERE is_frequent GROUP BY source, line
          HAVING bool_or(in_template) OR 2 * count_if(is_original) > count(*))
    GROUP BY source
), cleaned AS (
    SELECT doc_id, pages.source, lines,
           [line FOR line IN lines IF list_contains(frequent, trim(line, E' \t\f\r' || chr(11))) IS NOT TRUE] AS kept
    FROM pages LEFT JOIN boilerplate ON pages.source IS NOT DISTINCT FROM boilerplate.source
)
SELECT doc_id, source, IF(kept = [], '', array_to_string(kept, chr(10))) AS text,
       coalesce(len(lines) - len(kept), 0) AS n_dropped_lines
FROM cleaned
"""
