-- Top ten visitees after NFC, trimming space/tab/CR/LF and upper-casing each name.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log),
folded AS (
  SELECT upper(trim(nfc_normalize(p[20]), E' \t\r\n')) AS last_name,
         upper(trim(nfc_normalize(p[21]), E' \t\r\n')) AS first_name
  FROM pieces WHERE len(p) >= 21)
SELECT last_name, first_name, count(*)::BIGINT AS cnt
FROM folded GROUP BY ALL
ORDER BY cnt DESC, last_name, first_name
LIMIT 10
