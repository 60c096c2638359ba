-- DNS servers by failure rate.
WITH p AS (
  SELECT regexp_extract(line, '(\w+ \d+ \d+:\d+:\d+) (\S+) named\[\d+\]: client (\S+)#\d+: query: (\S+) IN (\S+) response: (\S+) \((\S+)ms\)',
                        ['ts', 'server', 'client', 'domain', 'qtype', 'code', 'ms']) AS g
  FROM dns_log_lines
), q AS (
  SELECT g.server AS server, g.code AS code, TRY_CAST(g.ms AS DOUBLE) AS ms FROM p WHERE g.server <> '' AND g.domain <> ''
), m AS (
  SELECT server, count(*) AS total_queries,
         count(*) FILTER (WHERE code IN ('NXDOMAIN', 'SERVFAIL', 'REFUSED', 'TIMEOUT')) AS failed_queries,
         round(100.0 * count(*) FILTER (WHERE code IN ('NXDOMAIN', 'SERVFAIL', 'REFUSED', 'TIMEOUT')) / count(*), 2) AS failure_rate,
         round(CAST(avg(CAST(ms AS DECIMAL(28,10))) AS DECIMAL(38,10)), 2) AS avg_response_ms,
         count(*) FILTER (WHERE code = 'NXDOMAIN') AS nxdomain_count, count(*) FILTER (WHERE code = 'TIMEOUT') AS timeout_count
  FROM q GROUP BY server
)
SELECT * FROM m ORDER BY failure_rate DESC NULLS LAST, server
