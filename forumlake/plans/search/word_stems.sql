-- The Porter2 stem of every word that a comment or a search uses, other than stop words.
-- r1 and r2 are the lengths of the word before its two regions.
WITH texts AS (
    SELECT text FROM forum_comments
    UNION ALL SELECT text FROM {{normalize_comments}}
    UNION ALL SELECT terms FROM saved_searches
), vocabulary AS (
    SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM texts
    EXCEPT
    SELECT word FROM stop_words
), regions AS (
    SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w0,
        length(regexp_extract(w0, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
        r1 + length(regexp_extract(w0[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM vocabulary
), plurals AS MATERIALIZED (
    SELECT *, CASE
        WHEN regexp_matches(w0, '(sses|..ie[ds])$') THEN w0[:-3]
        WHEN regexp_matches(w0, '(ie[ds]|[aeiouy].*[^us]s)$') THEN w0[:-2]
        ELSE w0 END AS w1
    FROM regions
), verb_endings AS MATERIALIZED (
    SELECT *, regexp_extract(w1, '^(.*[aeiouy].*)(ed|ing)(ly)?$', 1) AS base, CASE
        WHEN regexp_matches(w1, 'eed(ly)?$')
            THEN w1[:r1] || regexp_replace(w1[r1 + 1:], 'eed(ly)?$', 'ee')
        WHEN base = '' THEN w1
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN base[:-2]
        WHEN length(base) = r1
            AND regexp_matches(base, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$')
            THEN base || 'e'
        ELSE base END AS w2
    FROM plurals
), compounds AS MATERIALIZED (
    SELECT *, regexp_replace(w2, '(.[^aeiouy])[yY]$', '\1i') AS w3,
        regexp_extract(w3, '(a?tional|[ae]nci|a?bli|entli|izer|(iz)?ation|ator|alism|aliti|alli|'
            || '(ful|ous|ive)ness|ousli|iviti|biliti|ogi|fulli|lessli|li)$') AS s3,
        if(length(w3) - length(s3) < r1, w3, left(w3, length(w3) - length(s3)) || CASE
            WHEN s3 IN ('tional', 'entli', 'alli', 'ousli', 'fulli', 'lessli') THEN s3[:-3]
            WHEN s3 IN ('enci', 'anci', 'abli', 'bli') THEN s3[:-2] || 'e'
            WHEN s3 IN ('izer', 'ization', 'ational', 'ation', 'ator', 'iviti') THEN s3[:2] || 'e'
            WHEN s3 IN ('alism', 'aliti') THEN 'al'
            WHEN s3 LIKE '%ness' THEN s3[:3]
            WHEN s3 = 'biliti' THEN 'ble'
            WHEN w3 LIKE '%logi' THEN 'og'
            WHEN regexp_matches(w3, '[cdeghkmnrt]li$') THEN ''
            ELSE s3 END) AS w4
    FROM verb_endings
), derivations AS MATERIALIZED (
    SELECT *, regexp_extract(w4, '(a?tional|alize|icate|iciti|ical|ful|ness|ative)$') AS s4,
        if(length(w4) - length(s4) < if(s4 = 'ative', r2, r1), w4,
            left(w4, length(w4) - length(s4)) || CASE
                WHEN s4 = 'tional' THEN 'tion'
                WHEN s4 = 'ational' THEN 'ate'
                WHEN s4 IN ('ful', 'ness', 'ative') THEN ''
                ELSE s4[:2] END) AS w5
    FROM compounds
), residues AS MATERIALIZED (
    SELECT *,
        regexp_extract(w5, '(al|[ae]nce|er|ic|[ai]ble|ant|e?ment|ent|ism|ate|iti|ous|i[vz]e|ion)$')
            AS s5,
        if(length(w5) - length(s5) < r2 OR regexp_matches(w5, '[^st]ion$'), w5,
            left(w5, length(w5) - length(s5))) AS w6
    FROM derivations
)
SELECT word, CASE
    WHEN length(word) <= 2 OR word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes')
        THEN word
    WHEN word = 'skies' THEN 'sky'
    WHEN word IN ('dying', 'lying', 'tying') THEN word[1] || 'ie'
    WHEN word IN ('skis', 'idly', 'gently', 'singly') THEN word[:-2]
    WHEN word IN ('ugly', 'early', 'only') THEN word[:-2] || 'i'
    WHEN w1 IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed')
        THEN w1
    WHEN length(w6) > r2 AND regexp_matches(w6, '(e|ll)$') THEN replace(w6[:-2], 'Y', 'y')
    WHEN length(w6) > r1 AND w6 LIKE '%e'
        AND NOT regexp_matches(w6, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])e$')
        THEN replace(w6[:-2], 'Y', 'y')
    ELSE replace(w6, 'Y', 'y') END AS lexeme
FROM residues
