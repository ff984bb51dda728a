-- Household members of the census mentioned in app records, by name and birth year give or take two.
WITH persons AS ({{persons}}),
mentions AS (
    SELECT record_uid, birth_year, trim(regexp_replace(lower(concat_ws(' ', first_name, last_name)), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS same_name
    FROM persons WHERE first_name IS NOT NULL AND birth_year IS NOT NULL
),
lists AS (
    SELECT _uid, CAST(year AS BIGINT) AS year, json_extract(FamilyInfo, '$[*]') AS l
    FROM (SELECT _uid, FamilyInfo, regexp_replace(Year, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS year FROM census)
    WHERE json_valid(FamilyInfo) AND json_type(FamilyInfo) = 'ARRAY' AND regexp_full_match(year, '[0-9]{4}')
),
elements AS (SELECT _uid, year, unnest(l) AS e, generate_subscripts(l, 1) AS member_no FROM lists),
members AS (
    SELECT _uid, member_no, json_extract_string(e, '$.name') AS name, year - CAST(json_extract(e, '$.age') AS BIGINT) AS birth_estimate
    FROM elements
    WHERE json_type(e, '$.name') = 'VARCHAR' AND json_type(e, '$.age') IN ('BIGINT', 'UBIGINT')
),
pairs AS (
    SELECT m._uid, m.member_no, m.name, m.birth_estimate, p.record_uid, abs(m.birth_estimate - p.birth_year) AS off
    FROM members m JOIN mentions p
      ON trim(regexp_replace(lower(m.name), '[\s\v\x{85}\pZ]+', ' ', 'g')) = p.same_name AND abs(m.birth_estimate - p.birth_year) <= 2
)
SELECT _uid AS census_uid, CAST(member_no AS BIGINT) AS member_no, name, birth_estimate, count(*) AS mentions,
       first(record_uid ORDER BY off, record_uid) AS record_uid
FROM pairs GROUP BY _uid, member_no, name, birth_estimate
