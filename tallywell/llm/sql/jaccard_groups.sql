-- Groups of documents whose sets of four-word shingles are at least 85% alike, from all overlaps.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER reading, lead(word, 2) OVER reading,
                     lead(word, 3) OVER reading) AS shingle
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 0)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY 1, 2),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b)
SELECT doc_id, n_shingles, min(origin) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
