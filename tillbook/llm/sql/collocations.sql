WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS MATERIALIZED (
    SELECT lang, size, array_to_string(words[place:place + size - 1], ' ') AS phrase, count(*) AS f
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY ALL
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
held AS (
    SELECT lang, f, unnest([array_to_string(words[span[1]:span[2]], ' ')
                            FOR span IN [[1, 2], [2, 3], [3, 4], [1, 3], [2, 4]]
                            IF span[2] <= size AND span[2] - span[1] + 1 < size]) AS phrase
    FROM candidates
),
weakest_cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[1:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:4], ' ')
    ANTI JOIN held ON held.lang = c.lang AND held.phrase = c.phrase AND 100 * held.f >= 80 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest_cuts
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
