"""Reports for collectors, accountants and the dashboard, built on the silver and gold layers."""
