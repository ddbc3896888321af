-- Per address and tick with events: the state of its latest session after the tick.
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
, ticked AS (
  SELECT *, (epoch_us(event_time) // 10000000 + 1) * 10000000 AS t FROM sessioned
), last_in_tick AS (
  SELECT ip, t, arg_max(sno, event_time) AS sno FROM ticked GROUP BY ip, t
)
SELECT l.ip, make_timestamp(l.t) AS tick_end, min(s.event_time) AS session_start, max(s.event_time) AS session_end,
       count(*) AS event_count, epoch_us(min(s.event_time)) >= l.t - 10000000 AS is_new
FROM last_in_tick l JOIN ticked s ON s.ip = l.ip AND s.sno = l.sno AND s.t <= l.t
GROUP BY l.ip, l.t
