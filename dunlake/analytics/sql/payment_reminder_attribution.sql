SELECT paiement_id, payment.client_id, date_paiement, montant_paye, relance_id, type_relance,
    (date_paiement - date_relance)::INTEGER AS delai_jours
FROM typed_payments AS payment
LEFT JOIN dated_reminders AS reminder
    ON reminder.client_id = payment.client_id AND date_relance BETWEEN date_paiement - 30 AND date_paiement
WHERE paiement_id IS NOT NULL AND date_paiement IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY paiement_id ORDER BY date_relance DESC, relance_id DESC) = 1
