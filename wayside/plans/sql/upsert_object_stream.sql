-- The stored records after the change feed is applied landing day by landing day.
WITH {{_object_day_fold}}
SELECT * FROM folded
