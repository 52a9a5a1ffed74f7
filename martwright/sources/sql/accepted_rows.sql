-- The cleaned rows of the change logs.
SELECT * FROM cleaned_rows WHERE file_name IS NULL
