-- JSON user actions as typed rows with a normalized JSON message of the original string keys.
WITH k AS (
  SELECT body FROM action_records
  WHERE channel = 'kafka' AND json_valid(body) AND json_type(body) = 'OBJECT'
), v AS (
  SELECT json_extract_string(body, '$.userId') AS userId, json_extract_string(body, '$.browserName') AS browserName,
    json_extract_string(body, '$.browserCode') AS browserCode,
    json_extract_string(body, '$.browserUserAgent') AS browserUserAgent,
    json_extract_string(body, '$.currentLang') AS currentLang, json_extract_string(body, '$.screenWidth') AS screenWidth,
    json_extract_string(body, '$.screenHeight') AS screenHeight, json_extract_string(body, '$.clientIp') AS clientIp,
    json_extract_string(body, '$.clickDate') AS clickDate
  FROM k
)
SELECT userId AS user_id, browserName AS browser_name, browserCode AS browser_code, browserUserAgent AS user_agent,
  currentLang AS language, nullif(clientIp, '') AS client_ip,
  CASE WHEN regexp_full_match(screenWidth, '[+-]?[0-9]+') THEN TRY_CAST(screenWidth AS INTEGER) END AS screen_width,
  CASE WHEN regexp_full_match(screenHeight, '[+-]?[0-9]+') THEN TRY_CAST(screenHeight AS INTEGER) END AS screen_height,
  try_strptime(clickDate, '%Y-%m-%d %H-%M-%S') AS click_time,
  to_json(map_from_entries(list_filter([{'k': 'userId', 'v': userId}, {'k': 'browserName', 'v': browserName}, {'k': 'browserCode', 'v': browserCode}, {'k': 'browserUserAgent', 'v': browserUserAgent}, {'k': 'currentLang', 'v': currentLang}, {'k': 'screenWidth', 'v': screenWidth}, {'k': 'screenHeight', 'v': screenHeight}, {'k': 'clientIp', 'v': clientIp}, {'k': 'clickDate', 'v': clickDate}], lambda x: x.v IS NOT NULL)))::VARCHAR AS message
FROM v
