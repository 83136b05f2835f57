WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), runs AS (
    SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
    FROM words, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM runs GROUP BY lang, size, phrase
), candidates AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 30
), parts AS (
    SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail
    FROM candidates, range(1, 4) AS cut(k) WHERE k < size
), cuts AS (
    SELECT p.lang, p.phrase, p.a, k, l.f AS l, r.f AS r, (2000000::HUGEINT * p.a) // (l.f + r.f) AS score
    FROM parts p JOIN counts l ON l.lang = p.lang AND l.phrase = head JOIN counts r ON r.lang = p.lang AND r.phrase = tail
), scored AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, a, array_to_string(w[i:i + part - 1], ' ') AS phrase
    FROM candidates, range(2, 4) AS parts(part), range(1, 4) AS places(i)
    WHERE part < size AND i + part - 1 <= size
), longest AS (
    SELECT lang, phrase, max(a) AS longer FROM inner_phrases GROUP BY lang, phrase
), kept AS (
    SELECT s.* FROM scored s LEFT JOIN longest USING (lang, phrase) WHERE longer IS NULL OR 100 * longer < 80 * a
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)::INTEGER AS rank,
       phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN sizes USING (lang)
QUALIFY rank <= 2000
