-- Garbled section names restored from the five-name cycle by section id.
SELECT section_id,
       CASE WHEN section_name IN ('1? ???', '3? ???', '?? ? ???', '?? ???')
                 AND (section_id - 1) % 5 >= 0
            THEN (['1루 지정석', '3루 지정석', '포수 뒤 테이블석', '외야 자유석', '응원 구역'])
                 [((section_id - 1) % 5) + 1]
            ELSE section_name END AS section_name
FROM seat_sections
