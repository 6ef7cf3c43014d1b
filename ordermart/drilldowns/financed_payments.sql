SELECT
    order_id,
    payment_sequential,
    payment_value,
    if(payment_type = 'credit_card', payment_value, NULL) AS card_value,
    if(payment_installments > 1, payment_value, NULL) AS installment_value
FROM order_payments
