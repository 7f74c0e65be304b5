FROM ${monthly_kpis}
