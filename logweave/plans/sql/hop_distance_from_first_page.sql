-- Fewest link hops from page 1 to every reachable page, over distinct links between pages.
WITH RECURSIVE offsets AS (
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
  SELECT src, unnest(CASE WHEN len(dsts) = 0 THEN [NULL::BIGINT] ELSE dsts END) AS dst FROM usable),
edges AS (
  SELECT DISTINCT l.src, l.dst FROM links l
  WHERE l.src IN (SELECT id FROM pages) AND l.dst IN (SELECT id FROM pages)),
bfs(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM pages WHERE id = 1
  UNION
  SELECT e.dst, min(b.hops) + 1
  FROM bfs b JOIN edges e ON e.src = b.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.id = e.dst)
  GROUP BY e.dst)
SELECT id, hops::INTEGER AS hops FROM bfs
