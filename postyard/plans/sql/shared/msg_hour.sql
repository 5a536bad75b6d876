timezone('UTC', date_trunc('hour', timezone('UTC', msg_time)))
