SELECT description, uid, lower_visibility, higher_visibility FROM s_visibility
