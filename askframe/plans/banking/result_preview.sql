SELECT row_number() OVER (ORDER BY current_balance DESC NULLS LAST, account_id)::INT AS position, account_id,
       if(current_balance < 0, '-$', '$') || format('{:,}', floor(abs(current_balance))::BIGINT)
           || right(current_balance::VARCHAR, 3) AS balance_text,
       round(TRY_CAST(interest_rate::VARCHAR AS DECIMAL(30, 6)) * 100, 1)::VARCHAR || '%' AS rate_text,
       strftime(opened_date, '%b %-d, %Y') AS opened_text,
       greatest(count(*) OVER () - 20, 0) AS more_rows
FROM bank_accounts
WHERE account_status = 'Active'
QUALIFY position <= 20
