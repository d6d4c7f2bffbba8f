-- Legacy English section names replaced by canonical names.
SELECT section_id,
       CASE section_name
         WHEN '1B Reserved' THEN '1루 지정석'
         WHEN '3B Reserved' THEN '3루 지정석'
         WHEN 'Home Plate Table' THEN '포수 뒤 테이블석'
         WHEN 'Outfield Open' THEN '외야 자유석'
         WHEN 'Cheer Zone' THEN '응원 구역'
         ELSE section_name END AS section_name
FROM seat_sections
