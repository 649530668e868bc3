-- day_wise_preset: the 30 days ending 2025-03-31, stated directly in SQL.
SELECT * FROM ({day_wise_analytics}) dw WHERE date BETWEEN DATE '2025-03-02' AND DATE '2025-03-31'
