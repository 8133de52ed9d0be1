-- Every exported order row with its goods, its gross fees and its net revenue.
SELECT *,
       coalesce(net_total, 0)::DECIMAL(28, 6) + coalesce(discount, 0) AS goods,
       coalesce(shipping_fee, 0)::DECIMAL(28, 6) + coalesce(handling_fee, 0) AS fees,
       goods + 0.73 * fees AS revenue,
       exported_at::DATE AS load_day
FROM day_orders
