$x IN ('Interne', 'RecouvreTout', 'Agence Alpha', 'DebtCollect Pro')
