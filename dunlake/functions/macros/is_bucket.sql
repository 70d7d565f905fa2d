$x IN ('0-30 jours', '31-60 jours', '61-90 jours', '91-180 jours', '181-365 jours', '365+ jours')
