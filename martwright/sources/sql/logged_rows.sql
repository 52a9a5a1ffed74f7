-- The checked rows of the change logs.
SELECT * FROM checked_rows WHERE file_name IS NULL
