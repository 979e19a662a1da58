-- The terms that every other file in this folder builds on, in DuckDB's dialect.
WITH raw_texts AS NOT MATERIALIZED (
    SELECT topic, partition_no, msg_offset, sent_at, payload, NULL AS file_name, NULL AS line_no FROM topup_messages
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, line_text, file_name, line_no FROM topup_log_lines
),
json_objects AS (
    SELECT *,
        CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{') AND json_valid(payload) THEN payload END AS object
    FROM raw_texts
),
json_fields AS (
    SELECT *, object IS NOT NULL AS is_record,
        object ->> 'serviceName' AS service_name,
        object ->> 'interFacRst' AS interface_result,
        object ->> 'bussinessRst' AS business_result,
        trim(object ->> 'chargefee', ' ') AS amount_text,
        object ->> 'requestId' AS request_id,
        object ->> 'receiveNotifyTime' AS receive_time,
        object ->> 'provinceCode' AS province_code,
        object ->> 'subscriberNo' AS subscriber_no,
        object ->> 'channelCode' AS channel_code
    FROM json_objects
),
typed_fields AS (
    SELECT *,
        epoch_us(sent_at) // 1000 - (epoch_us(sent_at) % 1000 < 0)::INTEGER AS sent_ms,
        strftime(make_timestamp(epoch_us(sent_at)), '%Y%m%d') AS sent_day,
        (sent_at, topic, partition_no, msg_offset) AS arrival,
        translate(service_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS service,
        coalesce(interface_result = '0000', false) AS passed,
        coalesce(regexp_matches(request_id, '^[0-9]{12}'), false) AS has_minute,
        coalesce(business_result = '0000', false) AS is_success,
        CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN
            CASE WHEN abs(try_cast(amount_text AS DOUBLE)) < 0.001 THEN 0
                ELSE try_cast(amount_text AS DECIMAL(18, 2)) END
        END AS amount,
        list_transform([left(request_id, 17), receive_time], lambda digits:
            CASE WHEN regexp_full_match(digits, '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]{4}')
                    AND digits NOT LIKE '0000%'
                THEN epoch_ms(try_strptime(digits, '%Y%m%d%H%M%S%g')) END) AS instants
    FROM json_fields
),
parsed_texts AS (
    SELECT *,
        coalesce(service = 'rechargenotifyreq', false) AS is_notification,
        is_notification AND passed AS is_accepted,
        is_accepted AND has_minute AS is_order,
        coalesce(service_name = 'topUpSubmitReq', false) AND passed AND has_minute AS is_submit,
        left(request_id, 8) AS day, left(request_id, 10) AS hour, left(request_id, 12) AS minute,
        instants[1] AS start_ms, instants[2] AS end_ms,
        CASE WHEN is_success THEN coalesce(amount, 0) ELSE 0 END AS fee,
        CASE WHEN is_success THEN coalesce(instants[2] - instants[1], 0) ELSE 0 END AS cost_ms
    FROM typed_fields
),
usable_lines AS (
    SELECT line_no, split_part(line_text, ' ', 1) AS province_code, split_part(line_text, ' ', 2) AS name
    FROM province_lines WHERE province_code <> '' AND name <> ''
),
usable_updates AS (
    SELECT update_id, valid_from, split_part(line_text, ' ', 1) AS province_code, split_part(line_text, ' ', 2) AS name
    FROM province_updates WHERE province_code <> '' AND name <> ''
),
province_names AS (
    SELECT province_code, arg_max(name, line_no) AS name FROM usable_lines GROUP BY province_code
),
labelled_texts AS (
    SELECT parsed_texts.*, coalesce(name, 'UNKNOWN') AS province
    FROM parsed_texts LEFT JOIN province_names USING (province_code)
),
messages AS (SELECT * FROM labelled_texts WHERE topic IS NOT NULL),
logged_orders AS (SELECT * FROM labelled_texts WHERE file_name IS NOT NULL AND is_order),
topups AS (SELECT * FROM messages WHERE is_order),
timed_topups AS (SELECT * FROM topups WHERE start_ms IS NOT NULL),
measured_topups AS (SELECT * FROM timed_topups WHERE is_success AND end_ms IS NOT NULL),
first_attempts AS (
    SELECT * FROM (SELECT * FROM topups QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival) = 1)
    WHERE start_ms IS NOT NULL AND subscriber_no IS NOT NULL
),
message_faults AS (
    SELECT *, reason IN ('no_business_result', 'bad_start', 'bad_amount', 'bad_end') AS still_counted
    FROM (
        SELECT topic, partition_no, msg_offset, payload, unnest([
            CASE WHEN NOT is_record THEN 'not_record' END,
            CASE WHEN is_record AND service_name IS NULL THEN 'no_service' END,
            CASE WHEN is_notification AND interface_result IS NULL THEN 'no_interface_result' END,
            CASE WHEN is_accepted AND NOT has_minute THEN 'bad_request_id' END,
            CASE WHEN is_order AND business_result IS NULL THEN 'no_business_result' END,
            CASE WHEN is_order AND start_ms IS NULL THEN 'bad_start' END,
            CASE WHEN is_order AND is_success AND amount IS NULL THEN 'bad_amount' END,
            CASE WHEN is_order AND is_success AND end_ms IS NULL THEN 'bad_end' END]) AS reason
        FROM messages)
    WHERE reason IS NOT NULL
),
stored_offsets AS (
    SELECT group_name, field_name,
        regexp_full_match(field_name, '(?s).+-(0|[1-9][0-9]{0,8})')
            AND regexp_full_match(field_value, '[0-9]{1,18}') AS is_valid,
        CASE WHEN is_valid THEN regexp_replace(field_name, '-[0-9]+$', '') END AS topic,
        CASE WHEN is_valid THEN try_cast(split_part(field_name, '-', -1) AS INTEGER) END AS partition_no,
        CASE WHEN is_valid THEN try_cast(field_value AS BIGINT) END AS until_offset
    FROM offset_hashes
),
stored_days AS (
    SELECT day_key AS day,
        coalesce(max(whole) FILTER (field_name = 'total'), 0) AS total,
        coalesce(max(whole) FILTER (field_name = 'success'), 0) AS success,
        coalesce(max(amount) FILTER (field_name = 'money'), 0) AS money,
        coalesce(max(whole) FILTER (field_name = 'time'), 0) AS time_ms
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(field_value, '-?[0-9]{1,18}') THEN try_cast(field_value AS BIGINT) END AS whole,
            CASE WHEN regexp_full_match(field_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(field_value AS DECIMAL(18, 2)) END AS amount
        FROM day_hashes)
    GROUP BY day_key
),
stored_failures AS (
    SELECT protime[2:11] AS hour, CASE WHEN protime[13:] = 'None)' THEN 'UNKNOWN' ELSE protime[18:-3] END AS province,
        sum(counts)::BIGINT AS failures, count(*) AS source_rows
    FROM failure_appends
    WHERE counts IS NOT NULL AND regexp_full_match(protime, '(?s)\([0-9]{10},(Some\(.+\)|None)\)')
    GROUP BY ALL
)
