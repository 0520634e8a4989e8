-- uses: word_count
SELECT * FROM word_count WHERE "count" >= 5
