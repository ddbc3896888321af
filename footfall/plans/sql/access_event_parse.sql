-- Records whose first bracketed text reads as a time: topic, partition, offset, address, time, line.
SELECT topic, kafka_partition, kafka_offset, split_part(value, ' ', 1) AS ip,
       try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') AS event_time, value AS line
FROM access_records
WHERE try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL
