SELECT
  CASE WHEN json_type(j, '$.event.datetime') = 'VARCHAR' THEN json_extract_string(j, '$.event.datetime') END AS datetime,
  CASE WHEN json_type(j, '$.event.message') = 'VARCHAR' THEN json_extract_string(j, '$.event.message') END AS message,
  CASE WHEN json_type(j, '$.event.message_from') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.event.message_from') AS BIGINT)
       WHEN json_type(j, '$.event.message_from') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.event.message_from'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.event.message_from') AS BIGINT) END AS message_from,
  CASE WHEN json_type(j, '$.event.message_group') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.event.message_group') AS BIGINT)
       WHEN json_type(j, '$.event.message_group') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.event.message_group'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.event.message_group') AS BIGINT) END AS message_group,
  CASE WHEN json_type(j, '$.event.message_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.event.message_id') AS BIGINT)
       WHEN json_type(j, '$.event.message_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.event.message_id'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.event.message_id') AS BIGINT) END AS message_id,
  CASE WHEN json_type(j, '$.event.message_to') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.event.message_to') AS BIGINT)
       WHEN json_type(j, '$.event.message_to') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.event.message_to'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.event.message_to') AS BIGINT) END AS message_to,
  CASE WHEN json_type(j, '$.event.message_ts') = 'VARCHAR' THEN json_extract_string(j, '$.event.message_ts') END AS message_ts,
  CASE WHEN json_type(j, '$.event.reaction_from') = 'VARCHAR' THEN json_extract_string(j, '$.event.reaction_from') END AS reaction_from,
  CASE WHEN json_type(j, '$.event.reaction_type') = 'VARCHAR' THEN json_extract_string(j, '$.event.reaction_type') END AS reaction_type,
  CASE WHEN json_type(j, '$.event.subscription_channel') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.event.subscription_channel') AS BIGINT)
       WHEN json_type(j, '$.event.subscription_channel') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.event.subscription_channel'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.event.subscription_channel') AS BIGINT) END AS subscription_channel,
  CASE WHEN json_type(j, '$.event.user') = 'VARCHAR' THEN json_extract_string(j, '$.event.user') END AS "user",
  CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
  CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_type(j, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.lon') AS DOUBLE) END AS lon,
  date
FROM feed_docs
