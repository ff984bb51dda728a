-- The stored records after applying the change feed one UTC landing day after another. Per key and day
-- the latest landed, then newest row is the day's version; a version is taken when both its stamp and
-- the previous non-NULL stamp of the key (stored row first) are non-NULL and differ, or when it is the
-- first row of a new key; the key ends as its last taken row, keeping the first row's _createdAt.
stored AS (SELECT * EXCLUDE (GeoLocalization), 0 AS step FROM objects),
dated AS (
    SELECT * EXCLUDE (GeoLocalization),
           CAST(date_diff('day', DATE '1970-01-01', CAST(timezone('UTC', _landed_at) AS DATE)) AS BIGINT) AS step
    FROM object_changes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY _uid, step ORDER BY
        _landed_at DESC NULLS LAST, _updatedAt DESC NULLS LAST, _id DESC NULLS LAST, _createdAt DESC NULLS LAST,
        _permissions DESC NULLS LAST, CustomDocumentID DESC NULLS LAST, CreateUserID DESC NULLS LAST,
        ValidateUserID DESC NULLS LAST, Place DESC NULLS LAST, Photos DESC NULLS LAST, Persons DESC NULLS LAST,
        Address DESC NULLS LAST, Year DESC NULLS LAST, personsTAGS DESC NULLS LAST, yearTAGS DESC NULLS LAST,
        Status DESC NULLS LAST, CustomDocumentTypeID DESC NULLS LAST, AdditionalInfo DESC NULLS LAST,
        GeoLat DESC NULLS LAST, GeoLon DESC NULLS LAST, WebLink DESC NULLS LAST, ThumbnailPhoto DESC NULLS LAST,
        Signature DESC NULLS LAST, extraTags DESC NULLS LAST) AS rn
    FROM dated
),
versions AS (SELECT * EXCLUDE (rn, _landed_at) FROM ranked WHERE rn = 1),
seq AS (SELECT * FROM stored UNION ALL SELECT * FROM versions),
marked AS (
    SELECT *,
        row_number() OVER w AS pos,
        first_value(_updatedAt) OVER w AS anchor_u,
        last_value(_updatedAt IGNORE NULLS) OVER (PARTITION BY _uid ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_u,
        first_value(_createdAt) OVER w AS first_created
    FROM seq
    WINDOW w AS (PARTITION BY _uid ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
taken AS (
    SELECT *, max(CASE WHEN pos = 1 OR (anchor_u IS NOT NULL AND _updatedAt IS NOT NULL AND _updatedAt <> prev_u)
                       THEN step END) OVER (PARTITION BY _uid) AS last_step
    FROM marked
),
folded AS (
    SELECT _id, _uid, first_created AS _createdAt, _updatedAt, _permissions, CustomDocumentID, CreateUserID,
           ValidateUserID, Place, Photos, Persons, Address, Year, personsTAGS, yearTAGS, Status, CustomDocumentTypeID,
           AdditionalInfo, GeoLat, GeoLon, WebLink, ThumbnailPhoto, Signature, extraTags
    FROM taken WHERE step = last_step
)
