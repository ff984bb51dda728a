-- Merge of a reduced change batch into the stored records: a stored key takes its batch row (keeping
-- _uid and _createdAt) only when both update stamps are non-NULL and differ; new keys are inserted.
stored AS (SELECT * EXCLUDE (GeoLocalization) FROM objects),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY _uid ORDER BY
        _landed_at DESC NULLS LAST, _updatedAt DESC NULLS LAST, _id DESC NULLS LAST, _createdAt DESC NULLS LAST,
        _permissions DESC NULLS LAST, CustomDocumentID DESC NULLS LAST, CreateUserID DESC NULLS LAST,
        ValidateUserID DESC NULLS LAST, Place DESC NULLS LAST, Photos DESC NULLS LAST, Persons DESC NULLS LAST,
        Address DESC NULLS LAST, Year DESC NULLS LAST, personsTAGS DESC NULLS LAST, yearTAGS DESC NULLS LAST,
        Status DESC NULLS LAST, CustomDocumentTypeID DESC NULLS LAST, AdditionalInfo DESC NULLS LAST,
        GeoLat DESC NULLS LAST, GeoLon DESC NULLS LAST, WebLink DESC NULLS LAST, ThumbnailPhoto DESC NULLS LAST,
        Signature DESC NULLS LAST, extraTags DESC NULLS LAST) AS rn
    FROM batch_rows
),
batch AS (SELECT * EXCLUDE (rn, _landed_at) FROM ranked WHERE rn = 1),
taken AS (
    SELECT b.* EXCLUDE (_createdAt), s._createdAt AS kept_created
    FROM stored s JOIN batch b ON b._uid = s._uid
    WHERE s._updatedAt IS NOT NULL AND b._updatedAt IS NOT NULL AND s._updatedAt <> b._updatedAt
),
merged AS (
    SELECT * FROM stored s WHERE s._uid NOT IN (SELECT _uid FROM taken)
    UNION ALL
    SELECT _id, _uid, kept_created AS _createdAt, _updatedAt, _permissions, CustomDocumentID, CreateUserID,
           ValidateUserID, Place, Photos, Persons, Address, Year, personsTAGS, yearTAGS, Status, CustomDocumentTypeID,
           AdditionalInfo, GeoLat, GeoLon, WebLink, ThumbnailPhoto, Signature, extraTags
    FROM taken
    UNION ALL
    SELECT * FROM batch b WHERE b._uid NOT IN (SELECT _uid FROM stored)
)
