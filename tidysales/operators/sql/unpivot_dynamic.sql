-- Legacy sheets unpivoted over every non-identifier column (bigint widened to double).
SELECT source_file, combustivel, ano, regiao, estado, mes, volume
FROM (SELECT source_file, combustivel, ano, regiao, estado, CAST(janeiro AS DOUBLE) AS janeiro,
             fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro, ajuste
      FROM legacy_sales_wide)
UNPIVOT INCLUDE NULLS (volume FOR mes IN (janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro, ajuste))
