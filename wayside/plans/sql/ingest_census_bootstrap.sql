-- First census load: the stored table is a copy of the source.
SELECT * FROM census
