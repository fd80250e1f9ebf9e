-- Smallest page id in each page's component, link direction ignored, over links between pages.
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
  SELECT DISTINCT l.src AS a, l.dst AS b FROM links l
  WHERE l.src IN (SELECT id FROM pages) AND l.dst IN (SELECT id FROM pages) AND l.src <> l.dst),
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM pages
  UNION
  SELECT w.b, min(c.component)
  FROM cc c JOIN both_ways w ON w.a = c.id JOIN recurring.cc r ON r.id = w.b
  WHERE c.component < r.component
  GROUP BY w.b)
SELECT id, component FROM cc
