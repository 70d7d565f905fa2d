FROM conflicts_factures UNION ALL FROM conflicts_paiements
