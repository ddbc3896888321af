-- Duration metrics per 10 s tick from the first tick with an event to the last session's end,
-- by brute force over (session, tick) pairs.
WITH parsed AS (
  SELECT topic, kafka_partition, kafka_offset, arrived_at, value AS line,
         split_part(value, ' ', 1) AS ip,
         try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM access_records
), ev AS (SELECT * FROM parsed WHERE event_time IS NOT NULL),
kept AS (
  SELECT e.* FROM ev e
  WHERE NOT coalesce(epoch_us(e.event_time) + 1200000000 <
        (SELECT epoch_us(max(p.event_time)) FROM ev p WHERE p.arrived_at < e.arrived_at), false)
), marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) >= 30000000 THEN 1 ELSE 0 END AS brk
  FROM kept WINDOW w AS (PARTITION BY ip ORDER BY event_time, topic, kafka_partition, kafka_offset)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY event_time, topic, kafka_partition, kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM marked
), sessioned AS (
  SELECT *, min(event_time) OVER (PARTITION BY ip, sno) AS session_start FROM numbered
)
, sess AS (
  SELECT ip, sno, epoch_us(min(event_time)) AS s, epoch_us(max(event_time)) AS e FROM sessioned GROUP BY ip, sno
), bounds AS (
  SELECT min((epoch_us(event_time) // 10000000 + 1) * 10000000) AS lo,
         (SELECT max(((e + 30000000 - 1) // 10000000) * 10000000 + 10000000) FROM sess) AS hi FROM sessioned
), ticks AS (SELECT unnest(range(lo, hi + 1, 10000000)) AS t FROM bounds),
pairs AS (
  SELECT t.t, x.ip, x.sno, x.s FROM ticks t JOIN sess x ON x.s < t.t AND t.t < x.e + 30000000
), state AS (
  SELECT p.t, p.ip, p.sno, p.s, max(epoch_us(v.event_time)) AS last_before, count(*) AS n_before
  FROM pairs p JOIN sessioned v ON v.ip = p.ip AND v.sno = p.sno AND epoch_us(v.event_time) < p.t
  GROUP BY p.t, p.ip, p.sno, p.s
), act AS (
  SELECT * FROM state WHERE t - last_before < 30000000
), m AS (
  SELECT t, sum((last_before - s) // 1000) AS total_session_time,
         count(*) FILTER (WHERE (last_before - s) // 1000 < 60000) AS under_a_minute_count,
         count(*) FILTER (WHERE (last_before - s) // 1000 >= 60000 AND (last_before - s) // 1000 < 600000) AS one_to_ten_minute_count,
         count(*) FILTER (WHERE (last_before - s) // 1000 >= 600000) AS over_ten_minutes_count,
         count(*) FILTER (WHERE s >= t - 10000000) AS new_session_counts,
         count(*) AS total_session_counts, sum(n_before) AS total_session_event_counts
  FROM act GROUP BY t
), evc AS (
  SELECT (epoch_us(event_time) // 10000000 + 1) * 10000000 AS t, count(*) AS event_counts FROM sessioned GROUP BY 1
), dead AS (
  SELECT t.t, count(*) AS dead_session_counts FROM ticks t JOIN sess x
    ON x.s < t.t - 10000000 AND t.t - 10000000 < x.e + 30000000 AND t.t >= x.e + 30000000
  GROUP BY t.t
)
SELECT make_timestamp(ticks.t) AS tick_end,
       coalesce(m.total_session_time, 0)::BIGINT AS total_session_time,
       coalesce(m.under_a_minute_count, 0)::BIGINT AS under_a_minute_count,
       coalesce(m.one_to_ten_minute_count, 0)::BIGINT AS one_to_ten_minute_count,
       coalesce(m.over_ten_minutes_count, 0)::BIGINT AS over_ten_minutes_count
FROM ticks LEFT JOIN m USING (t)
