-- day_wise_totals: stated directly in SQL for its example parameters.
SELECT CAST(coalesce(sum(total_bookings),0) AS BIGINT) AS total_bookings, CAST(coalesce(sum(total_users),0) AS BIGINT) AS total_users,
       CAST(coalesce(sum(total_vendors),0) AS BIGINT) AS total_vendors, CAST(coalesce(sum(total_revenue),0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(total_profit),0) AS DECIMAL(38,2)) AS total_profit, CAST(coalesce(sum(deleted_users),0) AS BIGINT) AS deleted_users,
       CAST(coalesce(sum(deleted_vendors),0) AS BIGINT) AS deleted_vendors
FROM ({day_wise_analytics}) dw
