-- The spellings of five states, with each state's abbreviation and long name.
SELECT unnest(spellings) AS spelling, abbreviation, long_name
FROM (VALUES
    ('SC', 'SANTA CATARINA', ['SC', 'SANTA CATARINA', 'STA CATARINA', 'S. CATARINA']),
    ('PR', 'PARANA', ['PR', 'PARANA', 'PARANÁ']),
    ('RJ', 'RIO DE JANEIRO', ['RJ', 'RIO DE JANEIRO']),
    ('MG', 'MINAS GERAIS', ['MG', 'MINAS GERAIS']),
    ('SP', 'SAO PAULO', ['SP', 'SAO PAULO', 'SÃO PAULO'])
) AS states (abbreviation, long_name, spellings)
