-- The ten pages most alike each page in who links to them.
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
  SELECT src, unnest(CASE WHEN len(dsts) = 0 THEN [NULL::BIGINT] ELSE dsts END) AS dst FROM usable),
edges AS (
  SELECT DISTINCT l.src, l.dst FROM links l
  WHERE l.src IN (SELECT id FROM pages) AND l.dst IN (SELECT id FROM pages)),
indeg AS (SELECT dst, count(*) AS n FROM edges GROUP BY dst),
pairs AS (
  SELECT x.dst AS id, y.dst AS related_id, count(*) AS common_sources
  FROM edges x JOIN edges y ON x.src = y.src AND x.dst <> y.dst GROUP BY ALL),
scored AS (
  SELECT id, related_id, common_sources, common_sources / (a.n + b.n - common_sources)::DOUBLE AS similarity
  FROM pairs JOIN indeg a ON a.dst = id JOIN indeg b ON b.dst = related_id)
SELECT id, related_id, row_number() OVER w AS rank, common_sources, similarity
FROM scored WINDOW w AS (PARTITION BY id ORDER BY similarity DESC, related_id)
QUALIFY rank <= 10
