-- Number of pages that no link points to.
WITH offsets AS (
  SELECT file_name, sum(count(*)) OVER (ORDER BY file_name) - count(*) AS off
  FROM title_lines GROUP BY file_name),
pages AS (
  SELECT (t.line_no + o.off)::BIGINT AS id, t.title FROM title_lines t JOIN offsets o USING (file_name)),
parsed AS (
  SELECT file_name, line_no, line,
         TRY_CAST(regexp_extract(line, '^ *([0-9]+)', 1) AS BIGINT) AS src,
         list_transform(list_filter(string_split_regex(trim(substr(line, instr(line, ':') + 1)), ' +'),
                                    lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) AS dsts
  FROM link_lines),
usable AS (
  SELECT * FROM parsed
  WHERE regexp_full_match(line, ' *[0-9]+ *:[ 0-9]*') AND src IS NOT NULL
    AND NOT list_contains(list_transform(dsts, lambda x: x IS NULL), true)),
links AS (
  SELECT src, unnest(CASE WHEN len(dsts) = 0 THEN [NULL::BIGINT] ELSE dsts END) AS dst FROM usable)
SELECT count(*)::BIGINT AS num_pages FROM pages WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.dst = pages.id)
