-- One row per target occurrence of a usable line; null dst for a line without targets.
WITH parsed AS (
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
SELECT src, dst FROM links
