-- Long monthly rows of the legacy sheets, without the load time.
SELECT CASE WHEN ano BETWEEN 1000 AND 9999 AND list_position(['janeiro', 'fevereiro', 'marco', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'], mes) > 0
            THEN make_date(ano, list_position(['janeiro', 'fevereiro', 'marco', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'], mes), 1) END AS year_month,
       estado AS uf, combustivel AS product, 'm3' AS unit, volume
FROM (SELECT source_file, combustivel, ano, regiao, estado, CAST(janeiro AS DOUBLE) AS janeiro,
             fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro, ajuste
      FROM legacy_sales_wide)
UNPIVOT INCLUDE NULLS (volume FOR mes IN (janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro, ajuste))
