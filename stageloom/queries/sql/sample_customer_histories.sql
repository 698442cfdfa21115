FROM customer_history WHERE ('0x' || sha256(c_customer_id)[1:2])::INTEGER < 26
