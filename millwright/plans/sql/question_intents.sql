WITH matched AS (
    SELECT question_id, lower(coalesce(question, '')) AS text, list_distinct([
               CASE WHEN regexp_matches(text, 'temp|quente|calor') THEN 'temperature' END,
               CASE WHEN regexp_matches(text, 'falha es[st]a semana|teve alguma falha') THEN 'week_failures' END,
               CASE WHEN regexp_matches(text, 'máquina|equipamento') THEN 'machine_list' END,
               CASE WHEN contains(text, 'falha') AND NOT contains(text, 'semana') THEN 'failure_summary' END
           ] || [w FOR w IN ['desodorizador', 'caldeira', 'branqueamento', 'compressor'] IF contains(text, w)]) AS found
    FROM operator_questions
)
SELECT question_id,
       unnest(CASE WHEN regexp_full_match(text, '[\s\v\pZ]*(sair|exit|quit|ajuda|help)[\s\v\pZ]*') THEN ['command']
                   WHEN len(found) = 0 THEN ['general'] ELSE found END) AS intent
FROM matched
