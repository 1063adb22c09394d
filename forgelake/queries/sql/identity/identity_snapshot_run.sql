-- uses: roster_entries
SELECT * FROM roster_entries
