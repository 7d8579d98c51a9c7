"""SQL fragments shared by the expected-result SQL of the jobs (DuckDB dialect)."""

# Event-time text read by the readable-time rule: YYYY-MM-DD, 'T' or a space,
# HH:MM:SS, an optional fraction of 1-6 digits and an optional Z, naming a
# real date and an hour up to 23; anything else is NULL.
EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(TransactionStartTime,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                   AND substr(TransactionStartTime, 12, 2) <= '23'
              THEN TRY_CAST(replace(replace(TransactionStartTime, 'T', ' '), 'Z', '') AS TIMESTAMP)
         END"""

# Typed transactions: NaN amounts/values as NULL, event time parsed.
TYPED_TRANSACTIONS_SQL = f"""
typed AS (
  SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
         CountryCode, ProviderId, ProductId, ProductCategory, ChannelId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value",
         {EVENT_TIME_SQL} AS TransactionStartTime,
         PricingStrategy, FraudResult
  FROM transactions
)"""
