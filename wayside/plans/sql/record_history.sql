-- Every version of each record: the stored row, then landed versions that differ from the one before.
WITH landed AS (
    SELECT * FROM object_changes
    QUALIFY row_number() OVER (PARTITION BY _uid, _landed_at ORDER BY
        _updatedAt DESC NULLS LAST, _id DESC NULLS LAST, _createdAt DESC NULLS LAST, _permissions DESC NULLS LAST, CustomDocumentID DESC NULLS LAST, CreateUserID DESC NULLS LAST, ValidateUserID DESC NULLS LAST, Place DESC NULLS LAST, Photos DESC NULLS LAST, Persons DESC NULLS LAST, Address DESC NULLS LAST, Year DESC NULLS LAST, personsTAGS DESC NULLS LAST, yearTAGS DESC NULLS LAST, Status DESC NULLS LAST, CustomDocumentTypeID DESC NULLS LAST, AdditionalInfo DESC NULLS LAST, GeoLat DESC NULLS LAST, GeoLon DESC NULLS LAST, WebLink DESC NULLS LAST, ThumbnailPhoto DESC NULLS LAST, Signature DESC NULLS LAST, extraTags DESC NULLS LAST) = 1
),
seen AS (
    SELECT "_id", "_uid", "_createdAt", "_updatedAt", "_permissions", "CustomDocumentID", "CreateUserID", "ValidateUserID", "Place", "Photos", "Persons", "Address", "Year", "personsTAGS", "yearTAGS", "Status", "CustomDocumentTypeID", "AdditionalInfo", "GeoLat", "GeoLon", "WebLink", "ThumbnailPhoto", "Signature", "extraTags", CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM objects
    UNION ALL
    SELECT "_id", "_uid", "_createdAt", "_updatedAt", "_permissions", "CustomDocumentID", "CreateUserID", "ValidateUserID", "Place", "Photos", "Persons", "Address", "Year", "personsTAGS", "yearTAGS", "Status", "CustomDocumentTypeID", "AdditionalInfo", "GeoLat", "GeoLon", "WebLink", "ThumbnailPhoto", "Signature", "extraTags", _landed_at AS valid_from FROM landed
),
compared AS (
    SELECT *, row_number() OVER versions AS step, list_filter([
        CASE WHEN "AdditionalInfo" IS DISTINCT FROM lag("AdditionalInfo") OVER versions THEN 'AdditionalInfo' END,
        CASE WHEN "Address" IS DISTINCT FROM lag("Address") OVER versions THEN 'Address' END,
        CASE WHEN "CreateUserID" IS DISTINCT FROM lag("CreateUserID") OVER versions THEN 'CreateUserID' END,
        CASE WHEN "CustomDocumentID" IS DISTINCT FROM lag("CustomDocumentID") OVER versions THEN 'CustomDocumentID' END,
        CASE WHEN "CustomDocumentTypeID" IS DISTINCT FROM lag("CustomDocumentTypeID") OVER versions THEN 'CustomDocumentTypeID' END,
        CASE WHEN "GeoLat" IS DISTINCT FROM lag("GeoLat") OVER versions THEN 'GeoLat' END,
        CASE WHEN "GeoLon" IS DISTINCT FROM lag("GeoLon") OVER versions THEN 'GeoLon' END,
        CASE WHEN "Persons" IS DISTINCT FROM lag("Persons") OVER versions THEN 'Persons' END,
        CASE WHEN "Photos" IS DISTINCT FROM lag("Photos") OVER versions THEN 'Photos' END,
        CASE WHEN "Place" IS DISTINCT FROM lag("Place") OVER versions THEN 'Place' END,
        CASE WHEN "Signature" IS DISTINCT FROM lag("Signature") OVER versions THEN 'Signature' END,
        CASE WHEN "Status" IS DISTINCT FROM lag("Status") OVER versions THEN 'Status' END,
        CASE WHEN "ThumbnailPhoto" IS DISTINCT FROM lag("ThumbnailPhoto") OVER versions THEN 'ThumbnailPhoto' END,
        CASE WHEN "ValidateUserID" IS DISTINCT FROM lag("ValidateUserID") OVER versions THEN 'ValidateUserID' END,
        CASE WHEN "WebLink" IS DISTINCT FROM lag("WebLink") OVER versions THEN 'WebLink' END,
        CASE WHEN "Year" IS DISTINCT FROM lag("Year") OVER versions THEN 'Year' END,
        CASE WHEN "_createdAt" IS DISTINCT FROM lag("_createdAt") OVER versions THEN '_createdAt' END,
        CASE WHEN "_id" IS DISTINCT FROM lag("_id") OVER versions THEN '_id' END,
        CASE WHEN "_permissions" IS DISTINCT FROM lag("_permissions") OVER versions THEN '_permissions' END,
        CASE WHEN "_uid" IS DISTINCT FROM lag("_uid") OVER versions THEN '_uid' END,
        CASE WHEN "_updatedAt" IS DISTINCT FROM lag("_updatedAt") OVER versions THEN '_updatedAt' END,
        CASE WHEN "extraTags" IS DISTINCT FROM lag("extraTags") OVER versions THEN 'extraTags' END,
        CASE WHEN "personsTAGS" IS DISTINCT FROM lag("personsTAGS") OVER versions THEN 'personsTAGS' END,
        CASE WHEN "yearTAGS" IS DISTINCT FROM lag("yearTAGS") OVER versions THEN 'yearTAGS' END
    ], lambda name: name IS NOT NULL) AS changed
    FROM seen WINDOW versions AS (PARTITION BY _uid ORDER BY valid_from NULLS FIRST)
)
SELECT "_id", "_uid", "_createdAt", "_updatedAt", "_permissions", "CustomDocumentID", "CreateUserID", "ValidateUserID", "Place", "Photos", "Persons", "Address", "Year", "personsTAGS", "yearTAGS", "Status", "CustomDocumentTypeID", "AdditionalInfo", "GeoLat", "GeoLon", "WebLink", "ThumbnailPhoto", "Signature", "extraTags",
       row_number() OVER kept AS version_no, valid_from, lead(valid_from) OVER kept AS valid_to,
       CASE WHEN step = 1 THEN [] ELSE changed END AS changed_columns
FROM compared WHERE step = 1 OR len(changed) > 0
WINDOW kept AS (PARTITION BY _uid ORDER BY valid_from NULLS FIRST)
