-- Titles in dump form, as handed to the TSV writer.
SELECT * FROM title_basics
