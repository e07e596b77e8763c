-- balance sheets ranked richest first
SELECT *, (rank() OVER (ORDER BY net_worth DESC))::INTEGER AS wealth_rank,
       '$' || format('{:,.2f}', CAST(net_worth AS DOUBLE)) AS net_worth_display
FROM ({_balance_sheets})
