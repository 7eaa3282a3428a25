SELECT *, {{operators/derived_values}} FROM user_purchase
