-- Sessions active at 2026-03-02 12:00:00 counting only earlier events.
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
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count
FROM sessioned WHERE event_time < TIMESTAMP '2026-03-02 12:00:00'
GROUP BY ip, sno
HAVING epoch_us(TIMESTAMP '2026-03-02 12:00:00') - epoch_us(max(event_time)) < 30000000
