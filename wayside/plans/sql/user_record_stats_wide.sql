-- Records per creator, one column per record type, zeros filled.
WITH long AS ({{user_record_stats}}),
wide AS (
    SELECT create_user_id,
        CAST(sum(CASE WHEN record_type = 'typ_1' THEN records_count ELSE 0 END) AS BIGINT) AS typ_1,
        CAST(sum(CASE WHEN record_type = 'typ_2' THEN records_count ELSE 0 END) AS BIGINT) AS typ_2,
        CAST(sum(CASE WHEN record_type = 'typ_3' THEN records_count ELSE 0 END) AS BIGINT) AS typ_3,
        CAST(sum(CASE WHEN record_type = 'typ_4' THEN records_count ELSE 0 END) AS BIGINT) AS typ_4,
        CAST(sum(CASE WHEN record_type = 'typ_5' THEN records_count ELSE 0 END) AS BIGINT) AS typ_5,
        CAST(sum(CASE WHEN record_type = 'typ_6' THEN records_count ELSE 0 END) AS BIGINT) AS typ_6,
        CAST(sum(CASE WHEN record_type = 'typ_7' THEN records_count ELSE 0 END) AS BIGINT) AS typ_7,
        CAST(sum(CASE WHEN record_type = 'typ_8' THEN records_count ELSE 0 END) AS BIGINT) AS typ_8,
        CAST(sum(CASE WHEN record_type = 'typ_9' THEN records_count ELSE 0 END) AS BIGINT) AS typ_9,
        CAST(sum(CASE WHEN record_type = 'typ_unknown' THEN records_count ELSE 0 END) AS BIGINT) AS typ_unknown,
        CAST(sum(CASE WHEN record_type LIKE 'typ\_%' ESCAPE '\' AND record_type NOT IN
            ('typ_1', 'typ_2', 'typ_3', 'typ_4', 'typ_5', 'typ_6', 'typ_7', 'typ_8', 'typ_9', 'typ_unknown')
            THEN records_count ELSE 0 END) AS BIGINT) AS typ_other,
        CAST(sum(CASE WHEN record_type = 'spisy_rewizyjne' THEN records_count ELSE 0 END) AS BIGINT) AS spisy_rewizyjne
    FROM long GROUP BY create_user_id
)
SELECT *, typ_1 + typ_2 + typ_3 + typ_4 + typ_5 + typ_6 + typ_7 + typ_8 + typ_9 + typ_unknown + typ_other
          + spisy_rewizyjne AS total
FROM wide
