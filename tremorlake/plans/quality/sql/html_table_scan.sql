-- Only the entities that the catalog is known to write are decoded here.
WITH pieces AS (
    SELECT page_id, generate_subscripts(parts, 1) AS table_no, unnest(parts) AS piece
    FROM (SELECT page_id, regexp_split_to_array(html, '(?i)<table\b')[2:] AS parts FROM catalog_pages)
), table_rows AS (
    SELECT page_id, table_no, generate_subscripts(trs, 1) - 1 AS row_no, unnest(trs) AS tr
    FROM (SELECT *, regexp_extract_all(regexp_extract(piece, '(?is)^(.*?)</table>', 1),
                                       '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs FROM pieces)
), table_cells AS (
    SELECT page_id, table_no, row_no, generate_subscripts(tds, 1) AS column_no,
           regexp_replace(unnest(tds), '<[^>]*>', '', 'g')
               .replace('&nbsp;', ' ').replace('&#45;', '-').replace('&lt;', '<')
               .replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&')
               .regexp_replace('[\s\x{a0}]+', ' ', 'g').trim() AS text
    FROM (SELECT *, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS tds FROM table_rows)
), result_cells AS (
    SELECT * FROM table_cells
    QUALIFY table_no = min(table_no) FILTER (row_no = 0 AND text = 'UTC Time')
                       OVER (PARTITION BY page_id)
)
SELECT page_id, cell.row_no::INTEGER AS row_no, column_no::INTEGER AS column_no,
       head.text AS header_text, cell.text AS cell_text
FROM result_cells AS cell
LEFT JOIN (FROM result_cells WHERE row_no = 0) AS head USING (page_id, column_no)
WHERE cell.row_no > 0
